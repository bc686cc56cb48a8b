"""Jobs that process CSV article feeds from tyre suppliers."""
