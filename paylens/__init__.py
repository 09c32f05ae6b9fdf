"""paylens: Spark jobs for compensation-survey data.

Employers send one workbook a year with their employees' pay. paylens validates
and normalises every submission at once, matches rows to region and job-code
catalogues, carries codes and grades forward from last year, computes base,
cash and total compensation, and flags pay that breaks grade bands or stands out
from its peers. Every operator is a DataFrame transformation; rule violations
come back as tables, never as exceptions.
"""

__version__ = "0.1.0"
