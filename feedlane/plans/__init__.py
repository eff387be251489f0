"""Batch jobs over the archived feeds.

Every job function takes ``(spark, root)`` -- ``root`` being the folder holding
the feed tables -- and returns a DataFrame.  The cleaners are plain
``DataFrame -> DataFrame`` functions in ``cleaning``; the report logic lives in
functions over clean tables, so it can run on tables stored by the refresh
job as well as on freshly cleaned feeds.
"""
