"""Jobs over a landing folder of raw exports: builds, refreshes, checks and dashboard queries.

Each job takes the session and the folder holding ``facebook_ads``,
``google_ads`` and ``tiktok_ads`` and returns a DataFrame.  Jobs that publish
tables write them under :class:`admart.sources.Warehouse` and return the
stored table read back.
"""
