"""Publish, stream, store and analyse social posts on Apache Spark."""
