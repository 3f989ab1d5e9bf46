"""Result tables maintained by Structured Streaming.

Records reach the collector up to a day late and may be duplicated. None of these tables drops late data, so each
converges to its batch result regardless of arrival order, micro-batch boundaries or restarts.

That rules out watermarks, so each table keeps the minimum state its logic requires:

- only its own rows, where the top-ranked row per key is kept or rows can be merged (statement outcomes, the
  live log, bursts);
- one row per key in Spark's state store, where the result is an aggregate (live sessions);
- the event history in a narrow persistent table, where a late event can change how others are interpreted
  (startup outcomes, deadlines, error windows, alerts).
"""
