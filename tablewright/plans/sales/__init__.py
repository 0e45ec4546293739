"""Jobs on the sales table, which has no primary key and can be heavily skewed by parcel."""
