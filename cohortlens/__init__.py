"""Cohort selection and patient-level extraction over OMOP clinical tables, on Spark.

Given stacked code lists and a few study parameters, the library resolves the codes
against the vocabulary, builds a cohort of adults with a listed diagnosis, and extracts
that cohort's relapses, comorbidities, cancers, deaths, complications, demographics,
visits, medications, labs and treatment history. Every step is a DataFrame-to-DataFrame
function; nothing runs until an action, so Catalyst plans each extract as a whole.
"""

from cohortlens.plans.config import StudyConfig

__all__ = ["StudyConfig"]
