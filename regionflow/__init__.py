"""regionflow: Spark jobs for regional epidemic case and vaccination feeds.

Loading messy daily report files, resolving repeated and revised reports,
rolling figures up a place hierarchy, joining lookups, and deriving daily,
smoothed and per-capita metrics, all as DataFrame and Spark SQL plans.
"""
