"""Message sources. Each source yields ``seq``, ``payload``, ``event_time`` and ``arrived_at``."""
