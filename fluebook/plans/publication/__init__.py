"""The summary document and the pipeline that publishes all outputs together."""
