"""Writers for reports, quarantined records and incrementally updated tables."""
