"""Writers: text directories, single named files, SequenceFiles, topics and
the status ledger."""
