"""Detection of license texts and notices by aligning documents with templates."""
