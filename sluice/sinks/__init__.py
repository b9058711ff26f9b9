"""Delivery of job results: text files, topics, SQL tables, key-value hashes and search
indexes. Each sink takes an already shaped DataFrame (one micro-batch or a whole batch)
and runs its writes on the executors."""
