"""The stage jobs (bronze, silver, quality, gold) and the pipeline that runs them in order."""
