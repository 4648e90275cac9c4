"""Readers and writers: typed table scans, the per-folder quote file choice,
delivered CSV files, stored quote partitions and external SQL stores."""
