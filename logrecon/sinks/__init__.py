"""Writers: text folders, single files, per-batch partitions, tables."""
