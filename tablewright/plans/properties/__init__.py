"""Jobs that build and analyse a cleaned table of sold homes from the assessor's roll and sales records."""
