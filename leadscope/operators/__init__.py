"""DataFrame-to-DataFrame operators of the propensity pipeline and its reports."""
