"""Collection, curation and analysis of video-channel metadata on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, snapshot files,
the published channel table), ``operators`` (DataFrame transforms, merge, discovery,
routing, similarity), ``plans`` (jobs over a folder of input tables) and ``streaming``
(Structured Streaming over the inbox).
"""
