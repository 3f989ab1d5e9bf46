"""DataFrame transformations.

``ordered``, ``joins``, ``number_sets`` and ``graphs`` contain no gateway-specific logic. The other modules use
them to handle data skew, so that a very large session, script or workspace is not processed by a single task.
"""
