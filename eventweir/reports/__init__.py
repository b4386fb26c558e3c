"""Reports on message traffic. They take DataFrames, so they work with any source or catalog, including a live dataset's."""
