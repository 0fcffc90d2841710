"""Updates to stored tables from delivered files and change feeds."""
