"""Login auditing and abuse detection. No job in this package returns or writes a credential."""
