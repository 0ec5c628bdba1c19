"""The policy and monthly loss ratio marts, with related rankings, rollups and time series."""
