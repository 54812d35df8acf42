"""Population-health analytics on Spark: from FHIR bundles to a scored patient cohort and its reports.

The risk score is illustrative. It is not clinically validated and must not be used for clinical decisions.
"""
