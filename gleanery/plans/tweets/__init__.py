"""Jobs on the archive of tweets captured by saved searches."""
