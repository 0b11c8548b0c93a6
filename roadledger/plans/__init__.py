"""Batch jobs, with one package per type of workload.

Each module defines DataFrame transformations, named with verb phrases, and the jobs that run them on a folder of
tables. Each package's ``sql`` folder contains plain SQL reference queries, which the tests compare with the results
of its jobs.
"""
