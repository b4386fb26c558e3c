"""Ready-made jobs and reports, each a function of a session and a folder of stored tables (``sources.tables``).

Those that write take an ``output`` folder as well, and use a new one in the cluster's shared checkpoint folder
if none is given. Where a report can be stated in plain SQL, that SQL stands beside it, for the tests.
"""
