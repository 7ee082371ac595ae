"""DataFrame -> DataFrame building blocks of the payments pipeline."""
