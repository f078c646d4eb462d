"""Monthly emergency-department reporting on Spark.

Release files arrive as text lines; :mod:`edpanel.plans.refresh` merges
them into an organisation dimension and a fact panel, and the report modules
turn the panel into trends, cohorts, rankings and audits.
"""

__version__ = "0.1.0"
