"""DataFrame -> DataFrame building blocks of the classifier. They work on batch
and streaming frames alike unless a docstring says otherwise, and carry extra
columns (record ids, source files, times) through the stateless steps."""
