"""Jobs on the full assessor's roll, which has one row per parcel, whether sold or not."""
