"""Jobs that process the daily files written by a news poller."""
