"""Business reports over typed trips."""
