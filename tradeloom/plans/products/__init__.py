"""The product hierarchy and the cross-references that map source system codes to products."""
