"""Jobs for each business domain, built as DataFrame plans on top of the shared operators."""
