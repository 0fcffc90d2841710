"""Batch jobs, organised by domain.

Each module contains DataFrame transformations and job entry points of the form
``job(spark, data_dir)`` that run them on an input directory. Jobs that publish output also take ``out_dir``.
"""
