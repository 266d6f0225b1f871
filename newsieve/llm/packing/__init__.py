"""Pack documents into fixed-length training sequences while minimizing padding and document splitting."""
