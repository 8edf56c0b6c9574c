"""Brute-force reference implementations in plain Python that share no code with the library.

Each public function is named after a job, takes :class:`tests.support.tables.InputTables`, and
yields the job's expected rows. Rows may include extra fields used by other functions.
"""
