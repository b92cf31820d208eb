"""Multi-step jobs that publish outputs: cohort runs and table upserts."""
