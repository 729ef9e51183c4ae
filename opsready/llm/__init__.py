"""Training-data operators: de-duplication, decontamination, scoring, mixing and token output."""
