"""The named jobs.

Every job takes the session, the folder of a repository extract and its own
parameters (all with defaults), reads the relations it needs with declared
schemas and returns a lazy DataFrame (jobs that must write a table write it
first and return a frame over the written files).
"""
