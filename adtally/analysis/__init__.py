"""Reports and audits over the daily facts and the raw feeds, implemented as DataFrame transformations.

Throughout, ``ad_days`` and ``account_days`` are daily facts with ``month_year``, and ``ad_rows`` are
the valid, typed rows of the ad report before deduplication, so they include every fetch of each day.
"""
