"""DataFrame transformations. They write only intermediate results, and only when given a ``ScratchSpace``."""
