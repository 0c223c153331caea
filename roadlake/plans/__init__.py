"""Jobs over the project's tables.

Each job takes a Spark session and the folder holding the tables and returns its
result as a DataFrame.  Jobs that land tables or run streams write under a fresh
folder inside the session's shared checkpoint folder.
"""
