"""Multi-step jobs that build a model, keep it up to date and publish from it."""
