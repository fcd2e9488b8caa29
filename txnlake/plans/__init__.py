"""Predefined pipelines over a directory of exported tables. Each takes ``(spark, data_dir)``.

A plan runs the library's operators and jobs on those tables and returns the result. Any output is
written to a new directory in the shared workspace. If a plan can be expressed in SQL, an adjacent
``.sql`` file with the same name holds the reference query that the tests compare it against.
"""
