"""Readers, quarantines and writers for the raw text layouts."""
