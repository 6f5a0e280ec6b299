"""Patient pathways across stays: episodes, transfers and readmissions."""
