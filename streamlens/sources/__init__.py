"""Sources: text files and streams, collections, sockets, message logs, seeded
generators and a Python data source read in parallel partitions."""
