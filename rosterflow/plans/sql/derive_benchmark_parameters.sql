-- uses: file_parameters
SELECT * EXCLUDE (parameter_source) FROM file_parameters WHERE parameter_source = 'derived'
