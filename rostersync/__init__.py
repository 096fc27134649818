"""Synchronise an HR export with an identity directory on Spark.

From tables of persons, employments, departments and job titles, the link
tables written by earlier runs and a long-form export of the directory, the
jobs work out who needs an account, generate names and logins, plan a group per
department and job title, detect drifted labels and compute group membership.
Results are DataFrames of changes, rejects, new links and audit lines.
"""
