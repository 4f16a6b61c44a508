"""Jobs that clean agency records, link them to places, aggregate each source and validate the results."""
