"""Profiling, preprocessing and segmentation jobs for the mall customers dataset."""
