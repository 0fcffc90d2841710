"""Tables with one row per site: the profile, the extract, the map layer and the site table."""
