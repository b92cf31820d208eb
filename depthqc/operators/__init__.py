"""DataFrame -> DataFrame building blocks of coverage QC."""
