"""Models trained on ride history: trip duration, demand, accident risk and location clustering."""
