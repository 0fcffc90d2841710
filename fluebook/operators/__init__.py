"""DataFrame operators that Spark lacks, or provides only in a form that shuffles a whole group to one task.

They are generic and contain no emissions-specific logic.
"""
