"""Jobs that process tyre offers scraped from web shops."""
