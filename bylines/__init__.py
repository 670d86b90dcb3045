"""Byline profiles on Spark.

Turns a table of news articles into one profile per byline: article counts,
mean length and number of cited links, activity by weekday, department and
site, mean sentiment by weekday and department, the length of the latest
articles, and a rule-based trust score.  Every step is a DataFrame operator
made of built-in Spark expressions; see the README for the job layout.
"""

__version__ = "0.1.0"
