"""sluice: app-analytics and sensor-stream jobs on Spark DataFrames and Structured Streaming.

Raw inputs arrive as landing-file lines and topic logs in a message broker's schema. The
package turns them into typed rows, aggregates them in batch and as streams, and
delivers results to files, topics, SQL tables, key-value hashes and search indexes.
``sluice.plans.catalog`` lists every batch report by name.
"""

__all__ = ["session"]
