"""Report data sources: the ad platform, landing zone files and exported tables."""
