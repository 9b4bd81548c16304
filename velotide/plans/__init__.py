"""Query plans: each public function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the source tables (see ``velotide.sources.tables``).
The functions compose operators; nothing is collected to the driver.
"""
