"""Structured Streaming jobs that incrementally update stored tables.

Gifts can be filed years late and amended later still, so these streams use no watermark and never drop
late data. Each stream is exposed both as a function from a streaming DataFrame to a
:class:`~giftpanel.streaming.feeds.StreamingTable`, which can be started with any trigger, and as a job
taking ``(spark, data_dir)`` that processes all new input and then stops.
"""
