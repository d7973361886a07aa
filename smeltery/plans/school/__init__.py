"""School warehouse: transform replicated tables into a star schema through staging and intermediate models."""
