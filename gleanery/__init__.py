"""Spark jobs for tweet archives, news feeds, tyre supplier feeds, shop offers and machine sensors."""
