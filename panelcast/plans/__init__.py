"""Jobs: each builds one result from the input tables of a folder."""
