"""End-to-end jobs: each takes a session and the folder of landed tables.

A job reads raw tables by name under ``root``, runs the operators and
returns the result DataFrame.  Jobs that include writing a table
write it under a fresh run folder in the session's shared workspace and
return what they read back, so the returned plan starts from files.
"""
