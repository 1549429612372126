"""Jobs: each function takes ``(spark, data_dir)``, reads the tables it needs and
returns the job's result as a DataFrame. Reference SQL for a job, where its
result can be stated in SQL, sits beside it as a module constant."""
