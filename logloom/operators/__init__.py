"""DataFrame transformations.

``lines`` always refers to raw text rows with the log_lines schema, and ``records`` to structured
events with the log_records schema. Operators read only the columns they need. They do not
deduplicate redelivered rows unless their documentation says so.
"""
